"""Row-level column expressions for ratings, titles, export lines and seeded sampling."""
