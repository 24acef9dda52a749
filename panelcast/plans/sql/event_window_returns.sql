-- uses: event_returns
SELECT * FROM event_returns
