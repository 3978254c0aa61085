-- Fragment: converts the distinct (easting, northing) rows of a CTE named bng_in into
-- bng_out(easting, northing, lat, lon, finite). Inverse Transverse Mercator on Airy 1830 by the
-- Krueger series (third order in n), then a position-vector Helmert shift to WGS84 and Bowring's
-- closed form. Constants are derived here from the published parameters.
bng_c0 AS (
  SELECT 6377563.396e0 AS a, 6356256.909e0 AS b, 0.9996012717e0 AS k0,
         radians(49e0) AS phi0, radians(-2e0) AS lam0, 400000e0 AS fe, -100000e0 AS fn,
         446.448e0 AS tx, -125.157e0 AS ty, 542.060e0 AS tz,
         radians(0.150e0 / 3600e0) AS rx, radians(0.247e0 / 3600e0) AS ry, radians(0.842e0 / 3600e0) AS rz,
         -20.489e-6 AS sc, 6378137e0 AS aw, 1e0 / 298.257223563e0 AS fw
),
bng_c1 AS (
  SELECT *, (a - b) / (a + b) AS n, 1e0 - (b * b) / (a * a) AS e2, aw * (1e0 - fw) AS bw, fw * (2e0 - fw) AS ew2
  FROM bng_c0
),
bng_k AS (
  SELECT *,
         k0 * a / (1e0 + n) * (1e0 + n * n / 4e0 + n * n * n * n / 64e0) AS k0a,
         phi0 - (1.5e0 * n - 9e0 * n * n * n / 16e0) * sin(2e0 * phi0) + (15e0 * n * n / 16e0) * sin(4e0 * phi0)
           - (35e0 * n * n * n / 48e0) * sin(6e0 * phi0) AS mu0,
         n / 2e0 - 2e0 * n * n / 3e0 + 37e0 * n * n * n / 96e0 AS b1,
         n * n / 48e0 + n * n * n / 15e0 AS b2,
         17e0 * n * n * n / 480e0 AS b3,
         2e0 * n - 2e0 * n * n / 3e0 - 2e0 * n * n * n AS d1,
         7e0 * n * n / 3e0 - 8e0 * n * n * n / 5e0 AS d2,
         56e0 * n * n * n / 15e0 AS d3,
         ew2 / (1e0 - ew2) AS ep2
  FROM bng_c1
),
bng_1 AS (
  SELECT i.easting, i.northing, k.*,
         (CAST(i.northing AS DOUBLE) - k.fn) / k.k0a + k.mu0 AS xi,
         (CAST(i.easting AS DOUBLE) - k.fe) / k.k0a AS eta
  FROM bng_in i CROSS JOIN bng_k k
  WHERE i.easting IS NOT NULL AND i.northing IS NOT NULL
),
bng_2 AS (
  SELECT *,
         xi - b1 * sin(2e0 * xi) * cosh(2e0 * eta) - b2 * sin(4e0 * xi) * cosh(4e0 * eta)
            - b3 * sin(6e0 * xi) * cosh(6e0 * eta) AS xi1,
         eta - b1 * cos(2e0 * xi) * sinh(2e0 * eta) - b2 * cos(4e0 * xi) * sinh(4e0 * eta)
             - b3 * cos(6e0 * xi) * sinh(6e0 * eta) AS eta1
  FROM bng_1
),
bng_2b AS (SELECT *, sin(xi1) / cosh(eta1) AS sin_chi FROM bng_2),
bng_3 AS (
  SELECT *, asin(sin_chi) AS chi, lam0 + atan2(sinh(eta1), cos(xi1)) AS lam
  -- asin is undefined beyond [-1, 1]; such coordinates are not finite.
  FROM bng_2b WHERE abs(sin_chi) <= 1e0
),
bng_4 AS (SELECT *, chi + d1 * sin(2e0 * chi) + d2 * sin(4e0 * chi) + d3 * sin(6e0 * chi) AS phi FROM bng_3),
bng_5 AS (SELECT *, a / sqrt(1e0 - e2 * sin(phi) * sin(phi)) AS nu FROM bng_4),
bng_6 AS (
  SELECT *, nu * cos(phi) * cos(lam) AS x, nu * cos(phi) * sin(lam) AS y, nu * (1e0 - e2) * sin(phi) AS z
  FROM bng_5
),
bng_7 AS (
  SELECT *, tx + (1e0 + sc) * (x - rz * y + ry * z) AS gx,
            ty + (1e0 + sc) * (rz * x + y - rx * z) AS gy,
            tz + (1e0 + sc) * (z - ry * x + rx * y) AS gz
  FROM bng_6
),
bng_8 AS (SELECT *, sqrt(gx * gx + gy * gy) AS p FROM bng_7),
bng_9 AS (SELECT *, atan2(gz * aw, p * bw) AS th FROM bng_8),
bng_10 AS (
  SELECT easting, northing,
         degrees(atan2(gz + ep2 * bw * sin(th) * sin(th) * sin(th), p - ew2 * aw * cos(th) * cos(th) * cos(th))) AS lat,
         degrees(atan2(gy, gx)) AS lon
  FROM bng_9
),
bng_out AS (
  SELECT i.easting, i.northing,
         CASE WHEN isfinite(c.lat) AND isfinite(c.lon) THEN c.lat END AS lat,
         CASE WHEN isfinite(c.lat) AND isfinite(c.lon) THEN c.lon END AS lon,
         coalesce(isfinite(c.lat) AND isfinite(c.lon), false) AS finite
  FROM bng_in i LEFT JOIN bng_10 c ON i.easting = c.easting AND i.northing = c.northing
)
