"""Models trained on messages, the delivery log and scraped metrics."""
