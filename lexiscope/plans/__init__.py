"""Multi-step plans: ordered numbering, checked broadcasts, reports, token tables, similarity, learning."""
