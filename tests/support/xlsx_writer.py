"""Build small .xlsx files for tests."""

import io
import zipfile
from itertools import cycle
from xml.sax.saxutils import escape, quoteattr

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets):
    """Build .xlsx bytes from ``{tab: rows}``. Strings cycle through shared, inline and rich text.

    A sheet passed as a string is written verbatim as its row XML.
    """
    shared_strings = []
    styles = cycle(["shared", "inline", "rich"])

    def render_cell(value, reference):
        if isinstance(value, bool):
            return f'<c r="{reference}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{reference}"><v>{value}</v></c>'
        style = next(styles)
        if style == "inline":
            return (
                f'<c r="{reference}" t="inlineStr"><is>{_text_element(value)}</is></c>'
            )
        runs = f"<r><rPr><b/></rPr>{_text_element(value[:1])}</r><r>{_text_element(value[1:])}</r>"
        shared_strings.append(
            f"<si>{runs if style == 'rich' else _text_element(value)}</si>"
        )
        return f'<c r="{reference}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(values, row_no):
        cells = (
            (v, f"{_column_letters(i)}{row_no}")
            for i, v in enumerate(values)
            if v is not None
        )
        return (
            f'<row r="{row_no}">{"".join(render_cell(*cell) for cell in cells)}</row>'
        )

    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, (tab, rows) in enumerate(sheets.items()):
            if not isinstance(rows, str):
                rows = "".join(
                    render_row(values, row_no)
                    for row_no, values in enumerate(rows, start=1)
                )
            part = f"xl/worksheets/sheet{len(sheets) - i}.xml"
            archive.writestr(
                part,
                f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows}</sheetData></worksheet>',
            )
            sheets_xml += (
                f'<sheet name={quoteattr(tab)} sheetId="{i + 1}" r:id="r{i}"/>'
            )
            rels_xml += f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/{part}"/>'
        workbook_xml = f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        parts = {
            "xl/workbook.xml": workbook_xml,
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_NS}">{rels_xml}</Relationships>',
            "xl/strings.xml": f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>',
        }
        for part, content in parts.items():
            archive.writestr(part, content)
    return buffer.getvalue()


def _text_element(value):
    return f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
