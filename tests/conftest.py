from __future__ import annotations

import pytest

from tests.awkward_tables import generate_edge_case_records, write_tables
from tests.support import sample_data_dir, create_spark_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_spark_session(tmp_path_factory.mktemp("scratch"))


@pytest.fixture(scope="session")
def folders(tmp_path_factory, spark):
    return {
        "sample": sample_data_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_records()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "awkward"])
def tables(request, folders):
    return folders[request.param]
