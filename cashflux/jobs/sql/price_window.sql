-- Price rows dated five days before 2026-05-04 or later.
SELECT file_name, price_date, ticker, instrument, currency, price_mid
FROM prices WHERE price_date >= DATE '2026-04-29'
