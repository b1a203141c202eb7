"""DataFrame transformations: cleaning, joining, resampling and scoring."""
