-- The loaded price table.
SELECT * FROM prices
