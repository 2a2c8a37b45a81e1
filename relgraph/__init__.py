"""relgraph: a Spark engine for crawled related-video link graphs.

A crawl lists videos with their properties and the ids of the videos shown as
"related" to them.  relgraph parses the raw crawl files, loads them into a
vertex table (one row per video, the latest crawl line winning) and an edge
table (one row per directed related link), validates the load and measures the
graph: degrees and their statistics, PageRank with ranking, top-k and
write-back, components, cores, triangles and a set of crawl and store audits.

Everything is expressed with DataFrame operations so that Catalyst plans it
and it scales out with the cluster.  The package is organised as:

``functions``  column expressions (parsing, casts, keys)
``sources``    readers and writers (crawl text, crawl CSV, the graph store)
``operators``  DataFrame -> DataFrame building blocks
``plans``      end-to-end jobs and the named queries built from them
``streaming``  Structured Streaming ingest and monitoring jobs
"""

__version__ = "0.1.0"
