"""Models that learn scores, weights and recommendations from data instead of hard-coding them."""
