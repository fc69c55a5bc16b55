-- Batches are replayed in the order of scraping, so the same items win as in a single load.
SELECT * FROM load_scrape_batches
