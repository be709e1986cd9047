"""Business metrics on Silver and the star schema: revenue, distance, demand, flows and profit."""
