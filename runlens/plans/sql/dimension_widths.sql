SELECT *
FROM (VALUES ('source', 32), ('entity', 512), ('status', 64), ('severity', 64), ('category', 128),
             ('resource', 512), ('operation', 256)) AS widths(dimension, width)
