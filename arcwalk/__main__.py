"""CLI entry point for ``python -m arcwalk`` and ``spark-submit``."""

from arcwalk.cli import main

raise SystemExit(main())
