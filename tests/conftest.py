import os
from pathlib import Path

import pytest
from tests.samples import DirtyStudyGenerator, write_study


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample table directory, at a scale factor large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return DirtyStudyGenerator().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_study(tmp_path_factory.mktemp("empty"))
