-- Valid fixes, marked by whether they lie at their route's terminal.
SELECT *, msg_id IN (SELECT msg_id FROM _fence_tests WHERE fence_kind = 'TERMINAL' AND inside)
          AS at_terminal
FROM _valid_fixes
