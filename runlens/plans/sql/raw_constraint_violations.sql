-- uses: flatten_envelopes
SELECT partition_id, sequence_no, record_index, column_name, 'too_long' AS rule,
       length(text)::INTEGER AS actual_length, max_length
FROM flatten_envelopes,
     (VALUES ('source', source, 32), ('level', level, 32), ('status', status, 64), ('category', category, 128),
             ('operation_name', operation_name, 256), ('resource_id', resource_id, 512))
         AS widths(column_name, text, max_length)
WHERE length(text) > max_length
UNION
SELECT partition_id, sequence_no, record_index, 'payload_json', 'not_null', NULL, NULL
FROM flatten_envelopes
WHERE payload_json IS NULL
