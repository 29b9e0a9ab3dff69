from sparkbi.mail.outbox import mail_attachment_manifest, mail_recipient_outbox
from tests.rows import config
from tests.support import read_stored_rows, write_folder

FILES = {
    "b/mail/a/x.csv": "12",
    "b/mail/a/old/x.pdf": "345",
    "b/mail/a/notes.txt": "6",
    "b/mail/ab/y.csv": "7",
}


def test_manifest_lists_attachments_from_storage_and_reports_unsendable_jobs(
    spark, tables, tmp_path, target
):
    jobs = [
        config("workbook", "a"),
        config("workbook", "ab", emails=[None]),
        config("dashboard", "c"),
    ]
    mail_attachment_manifest(
        spark,
        tables.add("config_files", jobs),
        target,
        write_folder(tmp_path / "storage", FILES),
    )
    assert read_stored_rows(
        target, "attachments", "file_path", "object_name", "attachment"
    ) == [
        ("workbook/a.json", "mail/a/old/x.pdf", "x.pdf"),
        ("workbook/a.json", "mail/a/x.csv", "CSV_files.zip"),
        ("workbook/ab.json", "mail/ab/y.csv", "CSV_files.zip"),
    ]
    assert read_stored_rows(
        target, "_reports/unsendable_jobs", "file_path", "no_files", "no_recipients"
    ) == [
        ("dashboard/c.json", True, False),
        ("workbook/ab.json", False, True),
    ]


def test_outbox_has_one_message_per_recipient_entry(spark, tables, tmp_path, target):
    data_dir = tables.add(
        "config_files", [config("workbook", "a", emails=["x@example.com"] * 2)]
    )
    mail_recipient_outbox(
        spark, data_dir, target, write_folder(tmp_path / "storage", FILES)
    )
    assert read_stored_rows(target, "outbox") == [
        ("workbook/a.json", n, "x@example.com", "Figures", 3, 6) for n in (0, 1)
    ]
