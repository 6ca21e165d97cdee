"""Query plan building blocks shared by the operators: materialized tables, skew-safe joins and iteration."""
