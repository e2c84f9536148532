"""Score every run of adjacent lines against templates by Dice coefficient, using only built-in functions.

Each bigram is annotated with the position of its previous occurrence. This lets a run be extended line by line while
counting its distinct bigrams and its overlap with a template, without materialising the bigram set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    concat_ws,
    element_at,
    exists,
    flatten,
    get,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tidegate.functions.binding import let
from tidegate.functions.literals import array_literal

# ``distance`` and ``brevity`` are the negated Dice coefficient and template size, so better matches sort first.
_RUN_SCHEMA = "struct<first: int, last: int, distance: double, brevity: int>"


def find_matching_runs(lines: Column, templates: Column, min_dice: float) -> Column:
    """Return the ``first`` and ``last`` line numbers of non-overlapping runs that score at least ``min_dice``.

    ``lines`` must be non-empty, and each line needs a ``number``, one or more ``words`` and its distinct ``bigrams``.
    Each template needs ``bigrams`` and ``most``, the maximum bigram count of a matching run.
    """

    def match_templates(linked_lines: Column) -> Column:
        return flatten(
            transform(
                templates,
                lambda template: _find_template_runs(linked_lines, template, min_dice),
            )
        )

    selected_runs = _drop_overlapping_runs(
        let(
            sort_array(let(_link_bigram_occurrences(lines), match_templates)),
            _best_match_per_run,
        )
    )
    return transform(
        selected_runs,
        lambda run: _named_struct(
            first=lines[run.first].number, last=lines[run.last].number
        ),
    )


def _link_bigram_occurrences(lines: Column) -> Column:
    """For each line, list every ``bigram`` ending in it with its position (``place``) and ``previous`` position.

    Bigrams within line ``n`` have position ``2n + 1``. The bigram spanning the preceding line break has position ``2n``.
    """

    def assign_positions(line: Column, index: Column) -> Column:
        boundary_bigram = concat_ws(
            " ", element_at(get(lines, index - 1).words, -1), line.words[0]
        )
        line_bigrams = transform(
            line.bigrams,
            lambda bigram: _named_struct(bigram=bigram, place=2 * index + 1),
        )
        return array_append(
            line_bigrams, _named_struct(bigram=boundary_bigram, place=2 * index)
        )

    def add_previous_positions(by_bigram: Column) -> Column:
        def link_to_previous(entry: Column, index: Column) -> Column:
            previous_entry = get(by_bigram, index - 1)
            previous_position = when(
                previous_entry.bigram == entry.bigram, previous_entry.place
            ).otherwise(-1)
            return _named_struct(
                place=entry.place, previous=previous_position, bigram=entry.bigram
            )

        return transform(by_bigram, link_to_previous)

    def group_by_line(by_position: Column) -> Column:
        starts = array_compact(
            transform(
                by_position, lambda entry, index: when(entry.place % 2 == 0, index + 1)
            )
        )
        return zip_with(
            starts,
            lines,
            lambda start, line: F.slice(by_position, start, size(line.bigrams) + 1),
        )

    return let(
        sort_array(
            let(
                sort_array(flatten(transform(lines, assign_positions))),
                add_previous_positions,
            )
        ),
        group_by_line,
    )


def _find_template_runs(
    linked_lines: Column, template: Column, min_dice: float
) -> Column:
    """Return all runs that score at least ``min_dice`` against the template."""

    def add_shared_bigrams(entries: Column) -> Column:
        def filter_shared(shared_bigrams: Column) -> Column:
            return F.filter(
                entries, lambda entry: array_contains(shared_bigrams, entry.bigram)
            )

        return _named_struct(
            own=entries,
            shared=let(
                array_intersect(template.bigrams, entries.bigram), filter_shared
            ),
        )

    def find_all_runs(lines: Column) -> Column:
        return flatten(
            transform(
                lines,
                lambda _, first: _find_runs_from_line(first, lines, template, min_dice),
            )
        )

    return let(transform(linked_lines, add_shared_bigrams), find_all_runs)


def _find_runs_from_line(
    first: Column, lines: Column, template: Column, min_dice: float
) -> Column:
    """Return the matching runs that start at index ``first``, skipping any whose last line adds no new bigram."""

    def count_new_bigrams(entries: Column) -> Column:
        return size(
            F.filter(
                entries,
                lambda entry: (entry.previous <= 2 * first) & (entry.place > 2 * first),
            )
        )

    def add_line(acc: Column, last: Column) -> Column:
        def update_accumulator(counts: Column) -> Column:
            dice = 2 * counts.shared / (counts.size + size(template.bigrams))
            match = _named_struct(
                first=first, last=last, distance=-dice, brevity=-size(template.bigrams)
            )
            matches = when(
                (counts.size > acc.size) & (dice >= min_dice),
                array_append(acc.found, match),
            )
            return _named_struct(
                size=counts.size,
                shared=counts.shared,
                found=matches.otherwise(acc.found),
            )

        line = lines[last]
        return let(
            _named_struct(
                size=acc.size + count_new_bigrams(line.own),
                shared=acc.shared + count_new_bigrams(line.shared),
            ),
            update_accumulator,
        )

    # F.aggregate cannot exit early, so process lines in blocks of doubling size and skip them once a run is too large.
    def add_block(acc: Column, exponent: Column) -> Column:
        block_size = F.pow(lit(2), exponent).cast("int")
        start = first + block_size - 1
        end = least(first + 2 * block_size - 1, size(lines))
        can_extend = (acc.size <= template.most) & (start < end)
        return when(
            can_extend, aggregate(sequence(start, end - 1), acc, add_line)
        ).otherwise(acc)

    initial = _named_struct(
        size=lit(0), shared=lit(0), found=array_literal([], _RUN_SCHEMA)
    )
    return aggregate(
        sequence(lit(0), log2(size(lines) + 1).cast("int")), initial, add_block
    ).found


def _best_match_per_run(ordered: Column) -> Column:
    def is_best_match(run: Column, index: Column) -> Column:
        previous = get(ordered, index - 1)
        return (
            (index == 0) | (previous.first != run.first) | (previous.last != run.last)
        )

    return F.filter(ordered, is_best_match)


def _drop_overlapping_runs(runs: Column) -> Column:
    """Greedily select non-overlapping runs, preferring the longest template, then the highest Dice coefficient."""

    def append_if_disjoint(selected: Column, run: Column) -> Column:
        overlaps = exists(
            selected,
            lambda other: (other.first <= run.last) & (run.first <= other.last),
        )
        return when(overlaps, selected).otherwise(array_append(selected, run))

    ranked = sort_array(
        transform(
            runs,
            lambda run: _named_struct(
                brevity=run.brevity, distance=run.distance, run=run
            ),
        )
    )
    return aggregate(ranked.run, array_literal([], _RUN_SCHEMA), append_if_disjoint)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
