"""Fund analytics from filings and quotes: data quality, composition, returns and estimates."""
