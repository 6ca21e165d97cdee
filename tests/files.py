"""Helpers for writing input files and reading output directories in tests."""

from __future__ import annotations

import gzip
from pathlib import Path


def write_lines(path: Path, lines: list[str]) -> str:
    """Write a UTF-8 text file, gzipped if its name ends in ``.gz``, and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path.parent)


def write_edges(path: Path, edges: list[tuple], separator: str = "\t") -> str:
    """Write an edge list file and return its parent directory."""
    return write_lines(path, [f"{src}{separator}{dst}" for src, dst in edges])


def parts(output_dir: Path) -> list[Path]:
    """List the part files in an output directory, sorted by name."""
    return sorted(output_dir.glob("part-*"))


def read_output_text(output_dir: Path) -> str:
    """Read and concatenate the part files in an output directory, sorted by name."""
    return "".join(part.read_text(encoding="utf-8") for part in parts(output_dir))
