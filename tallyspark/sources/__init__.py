"""Sources and sinks: feed tables, workbook files, CSV / JSON exports."""
