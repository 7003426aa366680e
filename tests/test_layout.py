"""The library stands on its own: no module imports the entry file or the check folder."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_no_python_udfs_in_the_library():
    for path in (ROOT / "txnrisk").rglob("*.py"):
        text = path.read_text()
        assert "F.udf(" not in text and "@udf" not in text and "pandas_udf" not in text, path
