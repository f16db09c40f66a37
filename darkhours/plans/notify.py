"""Write alert changes to the outbox for a mailer or webhook to deliver. Nothing is sent here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.errors import StoreStateError
from darkhours.operators.notifications import find_alert_changes
from darkhours.sources.store import Store


def notify(store: Store, run_id: int | None = None) -> DataFrame:
    """Write the alert changes of a successful run (the latest by default) to the outbox.

    Each period the run evaluated is compared with the latest earlier run that evaluated it. This is
    idempotent: calling it again for the same run only returns the existing notifications.
    """
    successful_run_ids = store.ledger.successes()
    run_id = max(successful_run_ids, default=None) if run_id is None else run_id
    if run_id not in successful_run_ids:
        raise StoreStateError("Only a successful run can be notified")
    if (str(run_id),) not in store.outbox.partitions():
        periods = store.serving_runs({run_id})
        prior_runs = store.serving_runs(
            {other_id for other_id in successful_run_ids if other_id < run_id}
        )
        changes_df = find_alert_changes(
            store.detections.read(
                {(prior_runs[period], period) for period in periods.keys() & prior_runs}
            ),
            store.detections.read({(run_id, period) for period in periods}),
        )
        store.outbox.write(
            changes_df.withColumn("run_id", F.lit(run_id)), replacing=[(run_id,)]
        )
    return store.outbox.read({(run_id,)})
