"""SQL fragments shared by the reference queries. They follow the definitions row by row, without optimisations."""

RELEASE_YEAR = "TRY_CAST(regexp_extract(title, '[(/]([0-9]{4})[)/]$', 1) AS INTEGER)"
TITLE_WITHOUT_YEAR = "regexp_replace(title, '[(/][0-9]{4}[)/]$', '')"
RATING_IN_RANGE = "rating BETWEEN 0 AND 5 AND NOT isnan(rating)"
VALID_EVENTS = f"(SELECT DISTINCT * FROM rating_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND {RATING_IN_RANGE})"

ID_TERMS = {"item": "item_id", "user": "user_id"}
ALL_TERMS = ID_TERMS | {"genre": "genre", "year": "release_year"}
PENALTY_GRID = "list_transform(range(41), lambda step: step / 4)"


def valid_ratings_sql(table: str) -> str:
    """Return a subquery that selects the rows of ``table`` whose rating is in the valid range."""
    return f"(SELECT * FROM {table} WHERE {RATING_IN_RANGE})"


def join_movies_sql(relation: str) -> str:
    """Return a subquery that adds the title, genres and release year to ``relation``."""
    return f"(SELECT *, {RELEASE_YEAR} AS release_year FROM {relation} LEFT JOIN movies USING (item_id))"


def explode_genres_sql(relation: str) -> str:
    """Return a subquery that explodes each row of ``relation`` into one row per genre."""
    genre_list = "coalesce(string_split(genres, '|'), [NULL])"
    return f"""(
        SELECT *, unnest({genre_list}) AS genre, unnest(range(1, len({genre_list}) + 1))::INTEGER AS genre_pos
        FROM {join_movies_sql(relation)}
    )"""


def rmse(prediction: str = "prediction") -> str:
    """Return an aggregate expression for the root mean squared error."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


def cross_join_variants_sql(relation: str, variants: str = "[3.75::DOUBLE]") -> str:
    """Return a subquery that replicates ``relation`` for each model variant ``v``."""
    return f"(SELECT *, unnest({variants}) AS v FROM {relation})"


def fit_effects_ctes(train: str, terms: dict[str, str], penalty: str = "v") -> str:
    """Return the CTEs ``means`` and ``<term>_effects``, fitted for each variant ``v`` of ``train``.

    A ``{term}`` placeholder in ``penalty`` is replaced with the name of the term.
    """
    ctes = [
        f"step_mu AS (SELECT *, avg(rating) OVER (PARTITION BY v) AS mu, rating - mu AS left_mu FROM {train})",
        "means AS (SELECT v, count(*) AS train_rows, any_value(mu) AS mu FROM step_mu GROUP BY v)",
    ]
    for previous_term, (term, key) in zip(["mu", *terms], terms.items(), strict=False):
        ctes.append(f"""step_{term} AS (
            SELECT *,
                   sum(left_{previous_term}) OVER same / (count(*) OVER same + {penalty.format(term=term)})
                       AS {term}_effect,
                   left_{previous_term} - {term}_effect AS left_{term}
            FROM step_{previous_term}
            WINDOW same AS (PARTITION BY v, {key})
        )""")
        ctes.append(f"""{term}_effects AS (
            SELECT v, {key}, count(*) AS {term}_rows, any_value({term}_effect) AS {term}_effect
            FROM step_{term}
            GROUP BY v, {key}
        )""")
    return ",\n".join(ctes)


def predicted(
    train: str, relation: str, terms: dict[str, str], penalty: str = "v"
) -> str:
    """Return the CTEs of :func:`fit_effects_ctes`, followed by ``predicted`` and ``scored``.

    ``predicted`` covers every row of ``relation``; ``scored`` keeps only those with a known user and item.
    """
    columns = ", ".join(f"{term}_rows, {term}_effect" for term in terms)
    total_effect = " + ".join(f"coalesce({term}_effect, 0)" for term in terms)
    joins = "\n".join(
        f"LEFT JOIN {term}_effects ON {term}_effects.v = r.v AND {term}_effects.{key} IS NOT DISTINCT FROM r.{key}"
        for term, key in terms.items()
    )
    return f"""{fit_effects_ctes(train, terms, penalty)},
    predicted AS (
        SELECT r.*, mu, {columns}, mu + {total_effect} AS prediction
        FROM {relation} AS r LEFT JOIN means ON means.v = r.v
        {joins}
    ),
    scored AS (SELECT * FROM predicted WHERE item_rows IS NOT NULL AND user_rows IS NOT NULL)"""


def four_effect_prediction_ctes(
    relation: str, variants: str = "[3.75::DOUBLE]", penalty: str = "v"
) -> str:
    """Return the :func:`predicted` CTEs for the four-effect model of the rating history, with one row per genre."""
    train = cross_join_variants_sql(
        explode_genres_sql(valid_ratings_sql("ratings")), variants
    )
    return predicted(
        train,
        cross_join_variants_sql(explode_genres_sql(relation), variants),
        ALL_TERMS,
        penalty,
    )


def id_effect_prediction_ctes(relation: str, variants: str = "[3.75::DOUBLE]") -> str:
    """Return the :func:`predicted` CTEs for the item and user effect model of the rating history."""
    return predicted(
        cross_join_variants_sql(valid_ratings_sql("ratings"), variants),
        cross_join_variants_sql(relation, variants),
        ID_TERMS,
    )


def assign_bands_sql(relation: str) -> str:
    """Return a subquery that adds the distinct rating quartiles as ``edges``, and each row's ``band`` among them."""
    edges = f"(SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) FROM {relation})"
    return f"""(
        SELECT *, greatest(len(list_filter(edges, lambda edge: edge < rating)), 1)::INTEGER AS band
        FROM (SELECT *, {edges} AS edges FROM {relation})
    )"""


def drawn(relation: str, hash_input: str, denominator: int) -> str:
    """Return a subquery that flags a stratified sample as ``drawn``.

    The sample is 1/``denominator`` of each band, rounded up: the rows with the lowest MD5 hash of ``hash_input``.
    """
    return f"""(
        SELECT * EXCLUDE (edges),
               row_number() OVER (PARTITION BY band ORDER BY md5({hash_input}))
                   <= (count(*) OVER (PARTITION BY band) + {denominator - 1}) // {denominator} AS drawn
        FROM {assign_bands_sql(relation)}
    )"""


def known_ids_condition(train: str) -> str:
    """Return a predicate that is true when a row's user and item each appear in ``train``."""
    return f"user_id IN (SELECT user_id FROM {train}) AND item_id IN (SELECT item_id FROM {train})"
