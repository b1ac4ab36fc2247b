"""Load a public tokenizer file. Its contents ship with the tasks, so executors need no copy."""

from __future__ import annotations

import os
from pathlib import Path

from tillsight.errors import TillsightError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(file: str) -> str:
    """Read a tokenizer file. Relative paths are resolved against `$TOKENIZER_DIR`, if set."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    if not path.is_file():
        raise TillsightError(
            f"no tokenizer at {path}; give a full path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return path.read_text(encoding="utf-8")
