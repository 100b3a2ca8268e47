"""Copy the latest export to a fixed path, for tools that cannot resolve numbered releases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from curbstar.sources.releases import DraftRelease, Release

STABLE_FOLDER = "current"

# Marker file that identifies a folder as a copy and records its source release.
_RELEASE_MARKER = "_release"


def copy_to_stable_folder(
    release: Release, tables: Mapping[str, DataFrame], file_format: str
) -> None:
    """Copy the ``tables`` of a published release to its sibling ``current`` folder.

    The copy is staged and then swapped in with two renames, so readers never see a partial write,
    but the folder may briefly be missing. The previous copy is kept in the release as ``replaced``.
    """
    target = release.root / STABLE_FOLDER
    if target.exists() and not (target / _RELEASE_MARKER).exists():
        raise FileExistsError(f"{target} exists and is not a copy of an export")
    staged_copy = DraftRelease(
        release.spark, release.root, f"{release.name}/{STABLE_FOLDER}"
    )
    staged_copy.write_all(tables, file_format)
    (release.root / f"{staged_copy.name}/{_RELEASE_MARKER}").create_text(release.name)
    if target.exists():
        target.move_to(release.root / f"{release.name}/replaced")
    (release.root / staged_copy.name).move_to(target)
