from hypothesis import given
from hypothesis import strategies as st
from tutorprep.llm.cgk import min_substring_edit_distance


def reference_edit_distance(item, passage):
    row = [0] * (len(passage) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, passage_word in enumerate(passage):
            row.append(
                min(
                    prev_row[j] + (passage_word != item_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_substring_edit_distance_matches_dp_reference(item, passage):
    assert min_substring_edit_distance(item, passage)[0] == reference_edit_distance(
        item, passage
    )
