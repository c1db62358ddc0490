-- uses: opened_messages
SELECT partition_id,
       count(*) AS messages,
       count(*) FILTER (m.malformed) AS malformed,
       count(*) FILTER (NOT m.malformed AND len(m.records) = 0) AS without_records,
       count(*) FILTER (len(m.records) > 0) AS with_records,
       sum(len(m.records))::BIGINT AS records,
       count(*) - count(DISTINCT sequence_no) AS redelivered,
       max(sequence_no) - min(sequence_no) + 1 - count(DISTINCT sequence_no) AS missing_numbers
FROM opened_messages AS m
GROUP BY partition_id
