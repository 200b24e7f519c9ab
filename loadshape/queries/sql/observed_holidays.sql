-- Easter by the rule in Meeus, Astronomical Algorithms.
WITH years AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter
    FROM range(1, 10000) AS t (y)
), rules AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS id_hol,
           unnest(['Good Friday', 'Easter Monday', 'New Years Day', 'Early May bank holiday', 'Spring bank holiday',
                   'Summer bank holiday', 'Christmas Day', 'Boxing Day']) AS name_hol,
           unnest([easter - 2, easter + 1, make_date(y, 1, 1), make_date(y, 5, 7), make_date(y, 5, 31),
                   make_date(y, 8, 31), make_date(y, 12, 25), make_date(y, 12, 26)]) AS anchor
    FROM years
)
SELECT CASE WHEN id_hol IN (4, 5, 6) THEN anchor - (isodow(anchor) - 1)::INT
            WHEN id_hol IN (3, 7) AND isodow(anchor) >= 6 THEN anchor + (8 - isodow(anchor))::INT
            WHEN id_hol = 8 AND isodow(anchor) >= 6 THEN anchor + 2
            WHEN id_hol = 8 AND isodow(anchor) = 1 THEN anchor + 1
            ELSE anchor END AS hol_date,
       id_hol, name_hol
FROM rules
