"""DataFrame transformations shared by the reports, plans and streams."""
