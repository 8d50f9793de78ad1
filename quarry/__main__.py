"""``python -m quarry JOB ROOT``: the same as ``python -m quarry.cli``."""

from quarry.cli import main

main()
