"""Models trained on the data: ratings, item neighbours, movement, climate, crawlers."""
