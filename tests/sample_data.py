"""Where the sample tables are: the folder named by TEST_DATA_DIR."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """Folder of one sample scale, for example ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
