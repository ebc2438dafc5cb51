"""DuckDB SQL stating what the CSV loaders return."""

from ..functions.numeric import INTEGER_PREFIX, NUMBER_PREFIX

_VALUE = ("CASE WHEN {p} = '' THEN NULL WHEN lower({p}) LIKE '%nan' THEN 'NaN'::DOUBLE "
          "WHEN lower({p}) LIKE '%inf' OR lower({p}) LIKE '%infinity' THEN "
          "(CASE WHEN {p} LIKE '-%' THEN -1 ELSE 1 END) * 'Infinity'::DOUBLE "
          "ELSE TRY_CAST({p} AS DOUBLE) END")

PARSED_LINES = f"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM csv_lines),
k AS (SELECT *, CASE
        WHEN regexp_extract(file_name, '[^/]*$', 0) LIKE 'nn\\_regression\\_%' ESCAPE '\\' THEN 'nn_regression'
        WHEN regexp_extract(file_name, '[^/]*$', 0) LIKE 'regression\\_%' ESCAPE '\\' THEN 'regression'
        WHEN regexp_extract(file_name, '[^/]*$', 0) LIKE 'classification\\_%' ESCAPE '\\' THEN 'classification'
        WHEN regexp_extract(file_name, '[^/]*$', 0) LIKE 'polynomial\\_%' ESCAPE '\\' THEN 'polynomial'
      END AS kind FROM l),
t AS (SELECT *, list_filter(list_transform(string_split(line, ','),
                  lambda s: regexp_replace(s, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')), lambda s: s <> '') AS tok
      FROM k WHERE kind IS NOT NULL),
p AS (SELECT *, list_transform(tok, lambda s: regexp_extract(s, '{NUMBER_PREFIX}', 0)) AS pre FROM t),
s AS (SELECT *, CASE
        WHEN regexp_matches(line, '^[ \\t\\r\\n]*#') OR len(tok) < 2 OR (kind = 'polynomial' AND len(tok) <> 2) THEN 'skip'
        WHEN list_bool_or(list_transform(pre, lambda x: x = '')) THEN 'bad_number'
        WHEN kind = 'classification' AND TRY_CAST(regexp_extract(tok[-1], '{INTEGER_PREFIX}', 0) AS INT) IS NULL
          THEN 'bad_label'
        ELSE 'ok' END AS status
      FROM p)
SELECT line_id, file_name, line_no, line, kind, status,
       list_transform(pre, lambda x: {_VALUE.format(p='x')}) AS vals,
       TRY_CAST(regexp_extract(tok[-1], '{INTEGER_PREFIX}', 0) AS INT) AS label
FROM s
"""

XY_LINES = f"""
SELECT line_id, file_name, line_no, vals[1] AS x, vals[2] AS y FROM ({PARSED_LINES})
WHERE kind = 'polynomial' AND status = 'ok'
"""

CLASSIFICATION_LINES = f"""
SELECT line_id, file_name, line_no, vals[1:len(vals) - 1] AS features, label FROM ({PARSED_LINES})
WHERE kind = 'classification' AND status = 'ok'
"""

REGRESSION_LINES = f"""
SELECT line_id, file_name, line_no, vals[1:len(vals) - 1] AS features, vals[-1] AS target FROM ({PARSED_LINES})
WHERE kind = 'regression' AND status = 'ok'
"""

VECTOR_TARGET_LINES = f"""
SELECT line_id, file_name, line_no, vals[1:len(vals) - 1] AS features, [vals[-1]] AS targets FROM ({PARSED_LINES})
WHERE kind = 'nn_regression' AND status = 'ok'
"""

REJECTED_LINES = f"""
SELECT line_id, file_name, line_no, line, status AS reason FROM ({PARSED_LINES})
WHERE status IN ('bad_number', 'bad_label')
"""

# Pairs files: the first two comma fields of every line (empty fields kept), each read by its
# leading number after trimming; lines with fewer than two fields or an unreadable field are skipped.
PAIRS_LINES = f"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM csv_lines
           WHERE regexp_extract(file_name, '[^/]*$', 0) LIKE 'pairs\\_%' ESCAPE '\\'),
f AS (SELECT *, list_transform(string_split(line, ','),
                  lambda s: regexp_replace(s, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS fld FROM l),
p AS (SELECT *, regexp_extract(fld[1], '{NUMBER_PREFIX}', 0) AS a, regexp_extract(fld[2], '{NUMBER_PREFIX}', 0) AS b
      FROM f WHERE len(fld) >= 2)
SELECT line_id, file_name, line_no, {_VALUE.format(p='a')} AS x, {_VALUE.format(p='b')} AS y
FROM p WHERE a <> '' AND b <> ''
"""
