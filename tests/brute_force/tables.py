"""Input tables loaded as lists of dicts, and row helpers shared by the brute-force jobs."""

from collections import defaultdict

import pyarrow.parquet as pq

from tests.brute_force.reading import page

FETCH_ORDER = ("fetched_at", "capture_id")
STORE_ORDER = ("stored_at", "record_id")


def sort_rows(rows, *columns):
    return sorted(rows, key=lambda row: [row[name] for name in columns])


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[name] for name in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def get_latest_by_key(rows, key_columns, order_by):
    return {
        key: group[-1]
        for key, group in group_rows(sort_rows(rows, *order_by), *key_columns).items()
    }


class Tables:
    def __init__(self, folder):
        self.folder = folder

    def __getitem__(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def captures(self, *kinds):
        """Return captures of the given kinds, deduplicated by capture_id, in fetch order."""
        rows = (row for row in self["captures"] if row["kind"] in kinds or not kinds)
        return sort_rows(
            {row["capture_id"]: row for row in rows}.values(), *FETCH_ORDER
        )

    def runs(self, kind):
        return {run["run_id"]: run for run in self["crawl_runs"] if run["kind"] == kind}

    def current(self, entity):
        """Return the latest record for each answer or comment, keyed by ID."""
        rows = (
            row for row in self[f"{entity}_records"] if row[f"{entity}_id"] is not None
        )
        return get_latest_by_key(rows, [f"{entity}_id"], STORE_ORDER)

    def templates(self):
        return {row["kind"]: row["url_template"] for row in self["url_templates"]}

    def walks(self, *kinds):
        """Follow pagination links and return the numbered pages per (run_id, kind, subject_id).

        Kinds without a URL template are skipped.
        """
        templates, page_chains = self.templates(), {}
        for key, captures in group_rows(
            self.captures(*kinds), "run_id", "kind", "subject_id"
        ).items():
            if key[1] not in templates:
                continue
            usable_by_url = {
                row["url"]: row for row in captures if page(row["payload"])["usable"]
            }
            url, page_chains[key] = templates[key[1]].replace("{id}", key[2]), []
            while url in usable_by_url:
                capture = usable_by_url.pop(url)
                parsed = page(capture["payload"])
                page_chains[key].append(
                    dict(capture, **parsed, page_no=len(page_chains[key]) + 1)
                )
                url = None if parsed["is_end"] else parsed["next_url"]
        return page_chains
