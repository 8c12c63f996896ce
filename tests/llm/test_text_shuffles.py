"""Check how many times steps that return full documents shuffle the text when broadcast joins are disabled."""

import re

import pytest

from shelfcast.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from shelfcast.llm.queries import read_table
from shelfcast.llm.simhash import drop_near_duplicates


@pytest.fixture
def text_shuffles(capsys):
    def count_text_shuffles(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out, re.MULTILINE
        )
        return sum(
            bool(re.search(r"\b(row|text)#", columns)) for columns in exchange_inputs
        )

    return count_text_shuffles


def test_drop_near_duplicates_shuffles_text_once(at_scale, small_dir, text_shuffles):
    assert (
        text_shuffles(
            drop_near_duplicates(read_table(at_scale, small_dir, "documents"))
        )
        == 1
    )


def test_apply_mix_shuffles_text_once_for_placement_and_once_for_sharding(
    at_scale, small_dir, text_shuffles
):
    documents = read_table(at_scale, small_dir, "documents")
    assert (
        text_shuffles(
            apply_mix(
                documents, plan_mix(documents, assign_cyclic_weights(documents, [1]))
            )
        )
        == 2
    )
