"""Fund network analysis: cross-holdings and portfolio overlap."""
