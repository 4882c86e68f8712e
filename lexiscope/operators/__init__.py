"""DataFrame-in, DataFrame-out analysis steps: catalog, tokens, lexicons, sentiment, emotions, words, requests."""
