-- Each purchase line once, with its lead time if it was delivered and whether it was late.
SELECT DISTINCT *,
       if(received_at::DATE >= ordered_on, received_at::DATE - ordered_on, NULL) AS lead_days,
       received_at::DATE > promised_on AS late
FROM purchase_lines
