"""World trade, production and farm economics."""
