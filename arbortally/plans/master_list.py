"""Entity resolution that maps each recorded name to a canonical park.

Recorded and official names are linked by four kinds of evidence:

* `spelling`: the same words, ignoring case, accents, punctuation, word order and segment markers;
* `shared trees`: at least two trees in common, which tracks a park across a rename;
* `verdicts`: a majority of the pair's reviewers labelled it as the same park;
* `likeness`: one shared tree or a similar core name, confirmed by the trained matcher. This is the
  weakest evidence, so a name gets at most one such link, to a higher-priority name, and an official
  name gets none. Short core names are often similar by chance, so they require the shared tree.

Pairs rejected by reviewers are never linked directly. A park is a connected component of names
within one borough, so a rejected pair may still be merged transitively; it is then flagged.
Placeholders such as "NA" would connect unrelated parks, so they are left unresolved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import is_present, null_if_empty
from arbortally.functions.names import fingerprint
from arbortally.models.name_matcher import NameMatcher
from arbortally.operators.components import with_component
from arbortally.operators.edit_distance import edit_distance_join
from arbortally.operators.joins import lookup_join, with_group_totals
from arbortally.plans.parks import count_park_trees
from arbortally.plans.spellings import find_shared_tree_links
from arbortally.scratch import Measured, materialize

# Fingerprints of the placeholders that crews enter for a missing park name.
_PLACEHOLDER_NAMES = ("", "0", "A N", "D N", "NA", "ND", "NONE", "NULL")
# Long parks are recorded in segments, such as "(T3)", whose boundaries change from year to year.
_SEGMENT_PATTERN = r"\([Tt][0-9]+\)"
# Shorter core names, such as PLAGE and GLACE, are not treated as typos on edit distance alone.
_LONG_CORE_LENGTH = 7


def master_list(
    treatments: DataFrame, register: DataFrame, labelled_pairs: DataFrame
) -> DataFrame:
    """Return one row per recorded name, `nom_parc`, with its `n_trees` and canonical park.

    `park_name` identifies the park: its official name, or else its most frequent one. `park_id` is
    its register ID, and `n_names` and `park_trees` are its totals. `status` is `official` for a
    name in the register, `alias` for another name of a registered park, `unregistered`, or
    `stand_in` for a placeholder, whose park columns are all null. `evidence` lists the name's link
    types so that questionable merges can be traced. `is_disputed` flags a name that was merged
    with one that reviewers labelled as a different park.
    """
    matcher = NameMatcher.fit(labelled_pairs)
    all_names = materialize(
        _with_spelling_keys(_build_name_table(treatments, register), matcher)
    )
    names = all_names.shrink(lambda df: df.filter("NOT is_stand_in"))
    shared_trees = materialize(_find_shared_trees(treatments, names))
    verdicts = materialize(_aggregate_verdicts(labelled_pairs))

    # A lookup join on a large table reads its input twice, so materialize expensive steps first.
    spelling_key = F.struct("fingerprint", "borough")
    with_representatives = _with_representative(
        names.frame, spelling_key, "spelling_leader"
    )
    nodes = materialize(
        with_representatives.drop("core", "fingerprint", "is_stand_in")
    ).frame
    accepted_pairs = verdicts.frame.filter("is_accepted").select("lesser", "greater")
    candidate_links = (
        _as_links(nodes.select("nom_parc", "spelling_leader.nom_parc"), "spelling")
        .union(_as_links(find_shared_tree_links(shared_trees.frame), "shared trees"))
        .union(_as_links(accepted_pairs, "verdicts"))
        .union(
            _as_links(
                _generate_similarity_candidates(names.frame, shared_trees.frame),
                "likeness",
            )
        )
    )
    plausible = materialize(
        _filter_plausible_links(candidate_links, names, verdicts)
    ).frame
    matches = _as_links(
        _select_best_matches(plausible.filter("kind = 'likeness'"), matcher), "likeness"
    )
    links = materialize(
        matches.union(plausible.filter("kind != 'likeness'").select(*matches.columns))
    )
    components = with_component(nodes, "nom_parc", links.frame.drop("kind"), "group")
    resolved = materialize(_with_canonical_park(materialize(components).frame))
    totals = [F.count("*").alias("n_names"), F.sum("n_trees").alias("park_trees")]
    parks = (
        with_group_totals(resolved.frame, ["park_name"], *totals)
        .select(*resolved.frame.columns, "n_names", "park_trees")
        .join(_aggregate_evidence(links.frame), "nom_parc", "left")
        .join(_find_disputed_names(resolved, verdicts.frame), "nom_parc", "left")
    )
    placeholders = all_names.frame.filter("is_stand_in").select(
        "nom_parc", "n_trees", F.lit("stand_in").alias("status")
    )
    return parks.unionByName(placeholders, allowMissingColumns=True).fillna(
        {"is_disputed": False}
    )


def resolve_counts(counts: DataFrame, master: DataFrame) -> DataFrame:
    """Re-aggregate counts by `campaign` and canonical park; placeholders map to a null park."""
    park_lookup = materialize(master.select("nom_parc", "park_name"))
    if not park_lookup.fits_broadcast:
        counts = materialize(counts).frame
    resolved = lookup_join(counts, park_lookup, ["nom_parc"], "left")
    by_park = resolved.groupBy("campaign", F.col("park_name").alias("nom_parc"))
    return by_park.agg(F.sum("n_trees").alias("n_trees"))


def _build_name_table(treatments: DataFrame, register: DataFrame) -> DataFrame:
    """Return every recorded or official name with its main `borough`, `park_id` and `standing`.

    `standing` is a sort key in which lower values have higher priority: official names first, then
    those with more trees. For duplicate register names, the entry in the main borough is preferred.
    """
    normalized = treatments.withColumn("borough", null_if_empty("borough"))
    main_borough = F.min_by(
        "borough", F.struct(F.isnull("borough"), -F.col("n_trees"), "borough")
    )
    recorded_names = (
        count_park_trees(normalized, "borough")
        .groupBy("nom_parc")
        .agg(main_borough.alias("main_borough"), F.sum("n_trees").alias("n_trees"))
    )
    official_names = (
        register.filter(is_present("nom_parc"))
        .groupBy("nom_parc", null_if_empty("borough").alias("borough"))
        .agg(F.min("park_id").alias("park_id"))
    )
    is_other_borough = ~F.col("borough").eqNullSafe(F.col("main_borough"))
    best_entry = F.min(F.struct(is_other_borough, "park_id", "borough"))
    names = (
        recorded_names.join(official_names, "nom_parc", "full")
        .groupBy("nom_parc")
        .agg(
            F.coalesce(F.max("n_trees"), F.lit(0)).alias("n_trees"),
            F.coalesce(F.max("main_borough"), best_entry["borough"]).alias("borough"),
            best_entry["park_id"].alias("park_id"),
        )
    )
    priority = F.struct(
        F.isnull("park_id").alias("is_unofficial"),
        (-F.col("n_trees")).alias("rank"),
        "nom_parc",
        "park_id",
        "borough",
    )
    return names.withColumn("standing", priority)


def _with_spelling_keys(names: DataFrame, matcher: NameMatcher) -> DataFrame:
    base_name = F.regexp_replace("nom_parc", _SEGMENT_PATTERN, "")
    keyed = matcher.with_core(names, base_name).withColumn(
        "fingerprint", fingerprint(base_name)
    )
    is_placeholder = F.col("fingerprint").isin(*_PLACEHOLDER_NAMES) & F.isnull(
        "park_id"
    )
    return keyed.withColumn("is_stand_in", is_placeholder)


def _find_shared_trees(treatments: DataFrame, names: Measured) -> DataFrame:
    """Return names and their `standing` for trees with multiple names; only these create links."""
    tree_names = treatments.filter(F.isnotnull("tree_id") & is_present("nom_parc"))
    tree_names = materialize(tree_names.select("tree_id", "nom_parc").distinct()).frame
    shared_ids = tree_names.groupBy("tree_id").count().filter("count > 1").drop("count")
    shared_trees = materialize(
        lookup_join(tree_names, shared_ids, ["tree_id"], "left_semi")
    ).frame
    return lookup_join(shared_trees, names, ["nom_parc"]).select(
        "tree_id", "nom_parc", "standing"
    )


def _with_representative(df: DataFrame, key: Column, output_col: str) -> DataFrame:
    """Add the `standing` of the highest-priority name in each key group as `output_col`."""
    keyed = df.withColumn("_key", key)
    return with_group_totals(keyed, ["_key"], F.min("standing").alias(output_col)).drop(
        "_key"
    )


def _aggregate_verdicts(labelled_pairs: DataFrame) -> DataFrame:
    """Compute `is_accepted` per name pair by majority vote, excluding held-out labels and ties."""
    net_votes = F.sum(F.when(F.col("same_park"), 1).otherwise(-1))
    return (
        labelled_pairs.filter(~F.col("held_out"))
        .dropna(subset=["name_a", "name_b", "same_park"])
        .groupBy(*_unordered_pair())
        .agg(net_votes.alias("votes"))
        .filter(F.col("votes") != 0)
        .select("lesser", "greater", (F.col("votes") > 0).alias("is_accepted"))
    )


def _unordered_pair() -> list[Column]:
    name_cols = ("name_a", "name_b")
    return [
        F.least(*name_cols).alias("lesser"),
        F.greatest(*name_cols).alias("greater"),
    ]


def _as_links(pairs: DataFrame, kind: str) -> DataFrame:
    return pairs.toDF("name_a", "name_b").withColumn("kind", F.lit(kind))


def _aggregate_evidence(links: DataFrame) -> DataFrame:
    endpoints = links.select(
        F.explode(F.array("name_a", "name_b")).alias("nom_parc"), "kind"
    )
    kinds = F.array_join(F.sort_array(F.collect_set("kind")), ", ")
    return endpoints.groupBy("nom_parc").agg(kinds.alias("evidence"))


def _find_disputed_names(resolved: Measured, verdicts: DataFrame) -> DataFrame:
    parks = resolved.shrink(lambda df: df.select("nom_parc", "park_name"))
    rejected_pairs = verdicts.filter("NOT is_accepted")
    with_park = lookup_join(
        rejected_pairs, parks.renamed({"nom_parc": "lesser"}), ["lesser"]
    )
    conflicts = lookup_join(
        with_park, parks.renamed({"nom_parc": "greater"}), ["greater", "park_name"]
    )
    names = conflicts.select(F.explode(F.array("lesser", "greater")).alias("nom_parc"))
    return names.distinct().withColumn("is_disputed", F.lit(True))


def _generate_similarity_candidates(
    names: DataFrame, shared_trees: DataFrame
) -> DataFrame:
    """Pair names with their tree and core representatives, and representatives of similar cores.

    Only representatives are compared across cores, so a core with many names causes no fan-out.
    """
    by_tree = _with_representative(shared_trees, F.col("tree_id"), "leader")
    keyed = names.withColumn("key", F.struct("core", "borough"))
    representatives = materialize(
        keyed.groupBy("key").agg(F.min("standing").alias("leader"))
    )
    by_core = lookup_join(keyed, representatives, ["key"])
    pair_cols = ["nom_parc", "leader.nom_parc"]
    core_lookup = representatives.shrink(lambda df: df.select("key.core", "leader"))
    return (
        by_tree.select(*pair_cols)
        .union(by_core.select(*pair_cols))
        .union(_pair_similar_representatives(core_lookup))
    )


def _pair_similar_representatives(representatives: Measured) -> DataFrame:
    """Pair each unofficial representative with those whose core name is within two edits.

    Digits must match, so 12 is not a typo of 13. Links never cross boroughs, so borough is the
    blocking key. A core without a borough is compared against all boroughs.
    """
    unofficial = representatives.frame.filter("leader.is_unofficial")
    target_lookup = representatives.renamed({"core": "near", "leader": "other"})
    all_have_borough = representatives.frame.filter("leader.borough IS NULL").isEmpty()

    def assign_blocking_keys(
        df: DataFrame, own_null_key: str, other_null_key: str
    ) -> DataFrame:
        own_key = F.coalesce("leader.borough", F.lit(own_null_key))
        block = (
            own_key
            if all_have_borough
            else F.explode(F.array(own_key, F.lit(other_null_key)))
        )
        return df.select("core", block.alias("block")).distinct()

    cores = assign_blocking_keys(unofficial, "unplaced left", "unplaced right")
    targets = assign_blocking_keys(
        representatives.frame, "unplaced right", "unplaced left"
    ).toDF("near", "block")
    same_digits = F.regexp_replace("core", r"\D+", "") == F.regexp_replace(
        "near", r"\D+", ""
    )
    is_typo = same_digits & (
        F.greatest(F.length("core"), F.length("near")) >= _LONG_CORE_LENGTH
    )
    # Referencing `distance` prevents the filter from being pushed down to all candidate pairs.
    matches = edit_distance_join(cores, targets, max_distance=2, block="block")
    core_pairs = materialize(matches.filter((F.col("distance") == 0) | is_typo)).frame
    pairs = lookup_join(
        lookup_join(core_pairs, representatives, ["core"]), target_lookup, ["near"]
    )
    return pairs.filter("leader.is_unofficial").select(
        "leader.nom_parc", "other.nom_parc"
    )


def _filter_plausible_links(
    links: DataFrame, names: Measured, verdicts: Measured
) -> DataFrame:
    """Keep links between known names unless their boroughs conflict or reviewers rejected them.

    Each link includes the priority keys of its two names, `standing_a` and `standing_b`.
    """
    priorities = names.shrink(lambda df: df.select("nom_parc", "standing"))
    pairs = materialize(links.filter("name_a != name_b").distinct()).frame
    for side in "ab":
        renames = {"nom_parc": f"name_{side}", "standing": f"standing_{side}"}
        pairs = lookup_join(pairs, priorities.renamed(renames), [f"name_{side}"])
    same_borough = F.col("standing_a.borough") == F.col("standing_b.borough")
    pairs = pairs.filter(F.coalesce(same_borough, F.lit(True))).select(
        "*", *_unordered_pair()
    )
    rejected = verdicts.shrink(lambda df: df.filter("NOT is_accepted"))
    return lookup_join(pairs, rejected, ["lesser", "greater"], "left_anti").drop(
        "lesser", "greater"
    )


def _select_best_matches(candidates: DataFrame, matcher: NameMatcher) -> DataFrame:
    eligible = candidates.filter("standing_a.is_unofficial AND standing_b < standing_a")
    best_match = F.min_by("name_b", F.struct(-F.col("score"), "standing_b"))
    return (
        matcher.score(eligible)
        .filter("is_match")
        .groupBy("name_a")
        .agg(best_match.alias("name_b"))
    )


def _with_canonical_park(components: DataFrame) -> DataFrame:
    """Assign each park's highest-priority name as its canonical name.

    A component can span boroughs through a name with no borough. It is then split by borough, and
    that name is assigned to the component's main borough. Two official names remain separate parks,
    each with its own spelling variants.
    """
    main_borough = F.min(F.when(F.isnotnull("borough"), F.col("standing")))["borough"]
    with_main_borough = with_group_totals(
        components, ["group"], main_borough.alias("main_borough")
    )
    park_key = F.struct("group", F.coalesce("borough", "main_borough").alias("borough"))
    is_official = F.isnotnull("park_id")
    canonical_park = (
        F.when(is_official, F.col("standing"))
        .when(F.isnotnull("spelling_leader.park_id"), F.col("spelling_leader"))
        .otherwise(F.col("leader"))
    )
    status = (
        F.when(is_official, "official")
        .when(canonical_park["park_id"].isNotNull(), "alias")
        .otherwise("unregistered")
    )
    return (
        _with_representative(with_main_borough, park_key, "leader")
        .filter(F.col("n_trees") > 0)
        .select(
            "nom_parc",
            "n_trees",
            status.alias("status"),
            canonical_park["nom_parc"].alias("park_name"),
            canonical_park["park_id"].alias("park_id"),
            canonical_park["borough"].alias("borough"),
        )
    )
