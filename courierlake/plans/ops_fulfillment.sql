WITH {{vendor_history}}, {{fulfillment}}
SELECT * FROM ops
