"""Analytics on the star schema: recalls, safety signals, inventory and transit times."""
