"""A plain character-by-character CSV reader, used as the brute-force
check for the upload parsing jobs."""


def parse_body(body: str) -> list[list[str]]:
    if body.startswith("﻿"):
        body = body[1:]
    records, fields, cur = [], [], []
    i, n, quoted, was_quoted = 0, len(body), False, False
    while i < n:
        ch = body[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and body[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                cur.append(ch)
            i += 1
            continue
        if ch == '"' and not cur and not was_quoted:
            quoted, was_quoted = True, True
        elif ch == ",":
            fields.append("".join(cur))
            cur, was_quoted = [], False
        elif ch == "\n" or (ch == "\r" and i + 1 < n and body[i + 1] == "\n"):
            fields.append("".join(cur))
            records.append(fields)
            fields, cur, was_quoted = [], [], False
            if ch == "\r":
                i += 1
        else:
            cur.append(ch)
        i += 1
    if cur or fields or was_quoted:
        fields.append("".join(cur))
        records.append(fields)
    return records


def scan(files):
    """Rows (file_id, target_table, record_no, column_name, value)."""
    out = []
    for f in files:
        recs = parse_body(f["body"])
        if not recs:
            continue
        header = recs[0]
        for r, rec in enumerate(recs[1:], start=1):
            for j, name in enumerate(header):
                v = rec[j] if j < len(rec) else None
                out.append((f["file_id"], f["target_table"], r, name, v if v != "" else None))
    return out
