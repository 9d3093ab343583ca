"""SQL builders for processing per-document arrays without recomputing values for every element."""


def let(body: str, /, **bindings: str) -> str:
    """Build SQL for ``body`` with let-bindings. Each binding is evaluated once and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_name: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan of the named array, using the two-operand ``combine_template``.

    Each pass doubles the lookback distance (Hillis-Steele), so the scan takes O(n log n) steps, whereas appending to
    an accumulator array would take O(n^2).
    """
    combine_sql = combine_template.format(
        "so_far[place - shiftleft(1, pass)]", "element"
    )
    return f"""aggregate(sequence(0, int(log2(size({array_name}) + 1))), {array_name}, (so_far, pass) ->
        transform(so_far, (element, place) -> if(place < shiftleft(1, pass), element, {combine_sql})))"""
