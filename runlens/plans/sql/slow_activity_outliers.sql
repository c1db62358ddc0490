-- uses: latest_attempts
SELECT activity_run_id, folded_name AS activity_name, duration_sec_derived,
       median(duration_sec_derived::DOUBLE) OVER peers AS median_sec,
       mad(duration_sec_derived::DOUBLE) OVER peers AS mad_sec,
       (duration_sec_derived - median_sec) / greatest(mad_sec, 1) AS score
FROM latest_attempts
WHERE folded_status = 'succeeded' AND folded_name IS NOT NULL AND duration_sec_derived >= 0
WINDOW peers AS (PARTITION BY folded_name)
QUALIFY count(*) OVER peers >= 5 AND score > 5
