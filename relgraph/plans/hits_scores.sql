WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
h0 AS MATERIALIZED (SELECT video_id, 1.0::DOUBLE AS hub, 1.0::DOUBLE AS authority FROM v),
a1 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h0 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u1 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a1 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h1 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u1)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a1)), 0), 1.0) AS authority
   FROM u1 u JOIN a1 a USING (video_id)),
a2 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h1 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u2 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a2 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h2 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u2)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a2)), 0), 1.0) AS authority
   FROM u2 u JOIN a2 a USING (video_id)),
a3 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h2 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u3 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a3 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h3 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u3)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a3)), 0), 1.0) AS authority
   FROM u3 u JOIN a3 a USING (video_id)),
a4 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h3 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u4 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a4 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h4 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u4)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a4)), 0), 1.0) AS authority
   FROM u4 u JOIN a4 a USING (video_id)),
a5 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h4 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u5 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a5 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h5 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u5)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a5)), 0), 1.0) AS authority
   FROM u5 u JOIN a5 a USING (video_id)),
a6 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h5 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u6 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a6 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h6 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u6)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a6)), 0), 1.0) AS authority
   FROM u6 u JOIN a6 a USING (video_id)),
a7 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h6 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u7 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a7 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h7 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u7)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a7)), 0), 1.0) AS authority
   FROM u7 u JOIN a7 a USING (video_id)),
a8 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h7 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u8 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a8 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h8 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u8)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a8)), 0), 1.0) AS authority
   FROM u8 u JOIN a8 a USING (video_id)),
a9 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h8 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u9 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a9 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h9 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u9)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a9)), 0), 1.0) AS authority
   FROM u9 u JOIN a9 a USING (video_id)),
a10 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h9 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u10 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a10 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h10 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u10)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a10)), 0), 1.0) AS authority
   FROM u10 u JOIN a10 a USING (video_id)),
a11 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h10 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u11 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a11 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h11 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u11)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a11)), 0), 1.0) AS authority
   FROM u11 u JOIN a11 a USING (video_id)),
a12 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h11 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u12 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a12 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h12 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u12)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a12)), 0), 1.0) AS authority
   FROM u12 u JOIN a12 a USING (video_id)),
a13 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h12 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u13 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a13 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h13 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u13)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a13)), 0), 1.0) AS authority
   FROM u13 u JOIN a13 a USING (video_id)),
a14 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h13 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u14 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a14 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h14 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u14)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a14)), 0), 1.0) AS authority
   FROM u14 u JOIN a14 a USING (video_id)),
a15 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h14 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u15 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a15 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h15 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u15)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a15)), 0), 1.0) AS authority
   FROM u15 u JOIN a15 a USING (video_id)),
a16 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h15 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u16 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a16 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h16 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u16)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a16)), 0), 1.0) AS authority
   FROM u16 u JOIN a16 a USING (video_id)),
a17 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h16 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u17 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a17 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h17 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u17)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a17)), 0), 1.0) AS authority
   FROM u17 u JOIN a17 a USING (video_id)),
a18 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h17 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u18 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a18 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h18 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u18)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a18)), 0), 1.0) AS authority
   FROM u18 u JOIN a18 a USING (video_id)),
a19 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h18 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u19 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a19 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h19 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u19)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a19)), 0), 1.0) AS authority
   FROM u19 u JOIN a19 a USING (video_id)),
a20 AS MATERIALIZED (SELECT x.video_id, coalesce(s.a, 0.0) AS authority FROM v x
   LEFT JOIN (SELECT e.dst, sum(p.hub) AS a FROM e JOIN h19 p ON p.video_id = e.src GROUP BY e.dst) s ON s.dst = x.video_id),
u20 AS MATERIALIZED (SELECT x.video_id, coalesce(s.h, 0.0) AS hub FROM v x
   LEFT JOIN (SELECT e.src, sum(p.authority) AS h FROM e JOIN a20 p ON p.video_id = e.dst GROUP BY e.src) s ON s.src = x.video_id),
h20 AS MATERIALIZED (SELECT u.video_id,
     u.hub / coalesce(nullif(sqrt((SELECT sum(hub * hub) FROM u20)), 0), 1.0) AS hub,
     a.authority / coalesce(nullif(sqrt((SELECT sum(authority * authority) FROM a20)), 0), 1.0) AS authority
   FROM u20 u JOIN a20 a USING (video_id))
SELECT video_id, hub, authority FROM h20
