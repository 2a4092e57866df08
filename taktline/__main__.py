"""Entry point for ``python -m taktline``. This file can also be passed to ``spark-submit``."""

from taktline.cli import main

if __name__ == "__main__":
    main()
