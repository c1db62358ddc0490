-- uses: adjust_out_of_order
SELECT * FROM adjust_out_of_order
