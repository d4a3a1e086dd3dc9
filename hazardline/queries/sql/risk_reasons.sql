SELECT reading_id, ping_id, reasons FROM @assessed_dataset
