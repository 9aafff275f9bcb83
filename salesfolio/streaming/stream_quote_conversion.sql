-- uses: quote_conversion
SELECT order_no, quoted, first_invoiced, invoiced FROM quote_conversion WHERE won
