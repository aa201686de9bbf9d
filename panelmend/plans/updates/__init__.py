"""Incremental merges of late-arriving and corrected records into stored tables between full refreshes.

The update feed contains out-of-order and duplicate messages. The latest update has the greatest `changed_at`
(nulls are oldest), with ties broken by the greatest `update_id`; arrival order never affects the result.
"""
