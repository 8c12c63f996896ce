import pytest

from shelfcast.errors import ShelfcastError
from shelfcast.jobs.planning import run_planning
from shelfcast.jobs.replanning import replan
from shelfcast.operators.forecasting import recursive_mean_trainer
from shelfcast.sources.inputs import read_dimensions
from shelfcast.sources.results import ResultFolder


@pytest.fixture(scope="module")
def previous(spark, awkward_dir, tmp_path_factory):
    result_folder = ResultFolder(spark, str(tmp_path_factory.mktemp("previous")))
    run_planning(awkward_dir, result_folder, recursive_mean_trainer)
    return result_folder


@pytest.fixture(scope="module")
def deliveries(spark, awkward_dir):
    return list(
        read_dimensions(
            spark, awkward_dir, ["sales_feed", "inventory_recounts"]
        ).values()
    )


def test_replan_refuses_to_overwrite_previous_plan(awkward_dir, previous, deliveries):
    with pytest.raises(ShelfcastError, match="folder of its own"):
        replan(awkward_dir, previous, previous, *deliveries)
