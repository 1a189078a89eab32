-- Log messages with their JSON object, if they hold one, and its fields by JSON type.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
                  CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM raw_messages
), listed AS (
    SELECT *, list_transform(list_distinct(json_keys(doc)), lambda name: {
                  name: name, kind: json_type(doc, '/' || name), text: doc ->> ('/' || name)
              }) AS fields
    FROM parsed
)
SELECT *,
    map_from_entries([(f.name, f.text) FOR f IN fields]) AS texts,
    map_from_entries([(f.name, f.text) FOR f IN fields IF f.kind = 'VARCHAR']) AS strings,
    map_from_entries([(f.name, try_cast(f.text AS DOUBLE)) FOR f IN fields
                      IF f.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) AS numbers,
    map_from_entries([(f.name, try_cast(f.text AS BIGINT)) FOR f IN fields
                      IF f.kind IN ('BIGINT', 'UBIGINT')]) AS integers,
    map_from_entries([(f.name, try_cast(f.text AS DOUBLE)) FOR f IN fields
                      IF isfinite(try_cast(f.text AS DOUBLE))]) AS maybe_quoted
FROM listed
