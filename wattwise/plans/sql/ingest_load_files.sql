-- Cells of each scenario's latest CSV upload as series rows.
WITH points AS (
  SELECT scenario_id, role, source, slot, mwh
  FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, role, source, slot
                                     ORDER BY received_at DESC) AS rn FROM series_points)
  WHERE rn = 1),
texts AS (
  SELECT scenario_id, role, source,
         regexp_extract_all(text, '-?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?') AS toks
  FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, role, source
                                     ORDER BY entered_at DESC) AS rn FROM series_text)
  WHERE rn = 1),
typed AS (
  SELECT scenario_id, role, source, CAST(unnest(range(len(toks))) AS INTEGER) AS slot,
         TRY_CAST(unnest(toks) AS DOUBLE) AS mwh
  FROM texts WHERE len(toks) > 0),
uploads AS (
  SELECT scenario_id, demand_column,
         list_filter(regexp_split_to_array(content, '\r\n|\n|\r'),
                     lambda x: NOT regexp_matches(x, '^[\s\pZ]*$')) AS lines
  FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id
                                     ORDER BY uploaded_at DESC, file_id DESC) AS rn FROM load_files)
  WHERE rn = 1),
csv_rows AS (
  SELECT scenario_id, demand_column,
         regexp_extract_all(lines[1] || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS header,
         unnest(lines[2:]) AS line, unnest(range(len(lines) - 1)) AS slot
  FROM uploads WHERE len(lines) >= 2),
csv_cells AS (
  SELECT scenario_id, demand_column, slot, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells,
         unnest(header) AS name, unnest(range(len(header))) AS k
  FROM csv_rows),
csv AS (
  SELECT scenario_id,
         CASE WHEN CASE WHEN length(name) >= 2 AND starts_with(name, '"') AND ends_with(name, '"') THEN replace(name[2:-2], '""', '"') ELSE name END = demand_column THEN 'demand' ELSE 'supply' END AS role,
         CASE WHEN length(name) >= 2 AND starts_with(name, '"') AND ends_with(name, '"') THEN replace(name[2:-2], '""', '"') ELSE name END AS source, CAST(slot AS INTEGER) AS slot,
         CASE WHEN k < len(cells) THEN TRY_CAST(nullif(regexp_extract(CASE WHEN length(cells[k + 1]) >= 2 AND starts_with(cells[k + 1], '"') AND ends_with(cells[k + 1], '"') THEN replace(cells[k + 1][2:-2], '""', '"') ELSE cells[k + 1] END, '^[\s\pZ]*([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))', 1), '') AS DOUBLE) END AS mwh
  FROM csv_cells),
series AS (
  SELECT *, 'points' AS channel FROM points
  UNION ALL SELECT *, 'text' FROM typed
  UNION ALL SELECT *, 'csv' FROM csv)
SELECT scenario_id, role, source, slot, mwh FROM csv
