"""DataFrame transforms: staging, sales, inventory, workforce, calendar, quality."""
