-- uses: folded_events
SELECT * FROM folded_events WHERE origin = 'stored'
