SELECT * FROM trades WHERE symbol IN ('QZR-USD', 'VLM-EUR')
