"""DuckDB SQL stating what the row and label checks return, by brute force over every pair."""

from .neighbors_sql import EUCLIDEAN
from .preparation_sql import SCALED_QUERY_ROWS, STANDARDIZED_ROWS

_OTHER_ROWS = f"""
SELECT q.dataset, q.row_id, q.label, t.label AS other, {EUCLIDEAN} AS distance,
       row_number() OVER (PARTITION BY q.row_id ORDER BY {EUCLIDEAN}, t.row_id) AS place
FROM ({STANDARDIZED_ROWS}) q JOIN ({STANDARDIZED_ROWS}) t ON q.dataset = t.dataset AND q.row_id <> t.row_id
"""

ROWS_BEYOND_THRESHOLD = f"""
WITH own AS (SELECT dataset, row_id, max(distance) AS distance FROM ({_OTHER_ROWS}) WHERE place <= 5 GROUP BY ALL),
sorted AS (SELECT dataset, list(distance ORDER BY distance) AS d FROM own GROUP BY dataset),
t AS (SELECT dataset, d[len(d) - len(d) // 100] AS threshold FROM sorted),
pairs AS (SELECT q.row_id, q.dataset, {EUCLIDEAN} AS distance FROM ({SCALED_QUERY_ROWS}) q JOIN ({STANDARDIZED_ROWS}) t USING (dataset)),
far AS (SELECT row_id, dataset, list_max(min(distance, 5)) AS distance FROM pairs GROUP BY ALL)
SELECT row_id, dataset, distance, threshold, distance > threshold AS novel FROM far JOIN t USING (dataset)
"""

LABELS_WITHOUT_SUPPORT = f"""
WITH near AS (SELECT * FROM ({_OTHER_ROWS}) WHERE place <= 5),
v AS (SELECT row_id, dataset, label, other, count(*) AS votes FROM near GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, other) AS place,
             bool_or(label = other) OVER (PARTITION BY row_id) AS supported FROM v)
SELECT row_id, dataset, label::INT AS label, other::INT AS suggested, votes::INT AS votes FROM r WHERE place = 1 AND NOT supported
"""
