"""DataFrame operators: staging, match semantics, marts, quality rules, reports."""
