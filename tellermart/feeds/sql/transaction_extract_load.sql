SELECT file_name, line_no, verdict, txn.* FROM judged_lines
