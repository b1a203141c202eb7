"""Market analytics: seasonality, trends, events, price drivers, world trade, farm economics and auctioneers."""
