"""Check that the README's usage examples and package layout match the code."""

import re
from pathlib import Path

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")
OPTIONAL_PACKAGES = {"llm"}


def test_readme_examples_run(spark, awkward_extract):
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    assert examples
    exec("\n".join(examples), {"spark": spark, "extract": awkward_extract})


def test_packages_import_only_from_earlier_layers():
    first_cells = re.findall(
        r"^\| (`.*?`) \|", README.split("## Layout")[1], re.MULTILINE
    )
    layers = [re.findall(r"\w+", cell) for cell in first_cells]
    packages = {path.parent.name for path in ROOT.glob("churnmill/*/__init__.py")}
    assert {
        package for layer in layers for package in layer
    } == packages | OPTIONAL_PACKAGES

    allowed = set()
    for layer in layers:
        for package in layer:
            code = "".join(
                path.read_text(encoding="utf-8")
                for path in ROOT.glob(f"churnmill/{package}/*.py")
            )
            assert set(
                re.findall(r"from churnmill\.(\w+)", code)
            ) & packages <= allowed | {package}
        allowed.update(layer)
