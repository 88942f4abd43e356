"""Jobs over a landing zone, as functions of (spark, landing folder)."""
