"""Detail (DWD) layer: one fact row per page view, cart addition, order line, payment, refund or comment."""
