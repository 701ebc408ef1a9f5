"""CLI entry point: python -m effortbook --help"""

from effortbook.cli import main

raise SystemExit(main())
