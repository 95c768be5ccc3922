"""Column-level functions: dates, distances, HTML text nodes, degree rules, titles and styles."""
